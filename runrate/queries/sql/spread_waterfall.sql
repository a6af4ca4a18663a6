-- uses: calendar_waterfall
-- swap: client_months -> client_months_in_force
FROM calendar_waterfall
