-- The provider dimension with each provider's last month.
SELECT dim.*, max(period_date) AS last_period
FROM provider_dimension AS dim JOIN cleaned_returns USING (org_code)
GROUP BY ALL
