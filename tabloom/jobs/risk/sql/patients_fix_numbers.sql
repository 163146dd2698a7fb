-- Decimal text as numbers, and fractions as whole numbers.
WITH parsed AS (
    SELECT *,
        if(regexp_full_match(age, ' *-?[0-9]+([.,][0-9]+)? *'), try_cast(replace(age, ',', '.') AS DOUBLE), NULL) AS a,
        if(regexp_full_match(bmi, ' *-?[0-9]+([.,][0-9]+)? *'), try_cast(replace(bmi, ',', '.') AS DOUBLE), NULL) AS b
    FROM patients
)
SELECT row_id, a AS age, b AS bmi,
    if(a IS NULL AND trim(p.age, ' ') <> '', ['age'], [])
        || if(b IS NULL AND trim(p.bmi, ' ') <> '', ['bmi'], []) AS unreadable,
    try_cast(trunc(a * 100) AS BIGINT) AS age_pct, try_cast(trunc(b * 100) AS BIGINT) AS bmi_pct,
    try_cast(trunc(stress_level) AS BIGINT) AS stress_level,
    try_cast(trunc(physical_activity_days_per_week) AS BIGINT) AS activity_days
FROM parsed p
