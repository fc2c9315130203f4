-- Admissions of every region in every month, with the legend's order.
WITH cells AS (
    SELECT current_parent_org, period_date, sum(total_emergency_admissions)::BIGINT AS admissions
    FROM labelled_admissions WHERE period_date IS NOT NULL GROUP BY ALL
), legend AS (
    SELECT current_parent_org, sum(admissions)::BIGINT AS series_total,
           (row_number() OVER (ORDER BY series_total DESC NULLS LAST, current_parent_org))::INTEGER AS legend_position
    FROM cells GROUP BY current_parent_org
)
SELECT current_parent_org, period_date, admissions, series_total, legend_position
FROM legend CROSS JOIN (SELECT DISTINCT period_date FROM cells) LEFT JOIN cells USING (current_parent_org, period_date)
