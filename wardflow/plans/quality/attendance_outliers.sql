-- The months far from the median of the provider's months around them.
SELECT own.org_code, own.period_date, own.attendances, median(other.attendances) AS typical,
       count(*)::INTEGER AS neighbours,
       CASE WHEN own.attendances > 2 * typical THEN 'high'
            WHEN own.attendances < typical / 2 THEN 'low' END AS direction
FROM provider_months AS own JOIN provider_months AS other
    ON own.org_code = other.org_code AND abs(date_diff('month', own.period_date, other.period_date)) BETWEEN 1 AND 6
GROUP BY own.org_code, own.period_date, own.attendances
HAVING neighbours >= 6 AND typical > 0 AND direction IS NOT NULL
