-- The published periods of the day with their hours.
SELECT *
FROM (
    VALUES ('Madrugada', 0, 4), ('Manhã', 5, 11), ('Tarde', 12, 17), ('Noite', 18, 23)
) periods(periodo_dia, first_hour, last_hour)
