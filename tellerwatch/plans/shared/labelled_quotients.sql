-- `quotients` has kind, numerator and denominator; `labelled` adds the label, rounded in whole numbers.
labelled AS (
    SELECT *,
        if(denominator > 0, numerator, 0)::HUGEINT * if(kind = 'percent', 100, 1) AS top,
        if(denominator > 0, denominator, 1)::HUGEINT AS bottom,
        CASE
            WHEN kind = 'count' AND top >= 1000000 THEN {size: 1000000, suffix: 'M'}
            WHEN kind = 'count' THEN {size: 1000, suffix: 'K'}
            WHEN kind = 'duration' AND top >= 3600 * bottom THEN {size: 3600, suffix: 'h'}
            WHEN kind = 'duration' AND top >= 60 * bottom THEN {size: 60, suffix: 'm'}
            WHEN kind = 'duration' THEN {size: 1, suffix: 's'}
            ELSE {size: 1, suffix: if(kind = 'percent', '%', '')}
        END AS unit,
        if(kind = 'currency', 100, 10) AS steps_per_unit,
        (2 * abs(top) * steps_per_unit + bottom * unit['size']) // (2 * bottom * unit['size']) AS steps,
        CASE
            WHEN numerator IS NULL OR denominator IS NULL THEN 'N/A'
            WHEN kind = 'count' AND top < 1000 THEN top::VARCHAR
            ELSE if(kind = 'currency', '$', '') || if(top < 0 AND steps > 0, '-', '') || (steps // steps_per_unit)
                || '.' || substring((steps_per_unit + steps % steps_per_unit)::VARCHAR, 2) || unit['suffix']
        END AS label
    FROM quotients
)
