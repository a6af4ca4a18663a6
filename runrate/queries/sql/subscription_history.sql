-- uses: subscription_versions
SELECT * EXCLUDE (was_deleted) FROM subscription_versions
