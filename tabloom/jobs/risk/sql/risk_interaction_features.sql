-- The gender code and the eight combined features.
WITH parsed AS (
    SELECT row_id, gender,
        if(regexp_full_match(COLUMNS(['age', 'bmi']), ' *-?[0-9]+([.,][0-9]+)? *'),
            try_cast(replace(COLUMNS(['age', 'bmi']), ',', '.') AS DOUBLE), NULL),
        if(isfinite(COLUMNS(* EXCLUDE (row_id, gender, age, bmi))),
            COLUMNS(* EXCLUDE (row_id, gender, age, bmi)), NULL)
    FROM patients
)
SELECT row_id,
    CASE WHEN gender IN ('Male', '1', '1.0') THEN 1 WHEN gender IN ('Female', '0', '0.0') THEN 0 END AS gender_code,
    bmi * diabetes AS bmi_diabetes,
    systolic_blood_pressure * diastolic_blood_pressure AS pressure_product,
    exercise_hours_per_week / nullif(sedentary_hours_per_day + 0.001, 0) AS lifestyle_score,
    triglycerides * sedentary_hours_per_day AS trig_sedentary,
    exercise_hours_per_week * age AS exercise_age1,
    bmi * exercise_hours_per_week AS bmi_exercise1,
    ck_mb + troponin AS cardiac_markers2,
    cholesterol * income AS chol_income
FROM parsed
