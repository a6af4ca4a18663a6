-- uses: calendar_waterfall
-- swap: client_months -> group_months_in_force
FROM calendar_waterfall
