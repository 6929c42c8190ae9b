SELECT week_start, organization, coalesce(sum(transit), 0) / 7.0 AS transit_day,
       coalesce(sum(intake), 0) / 7.0 AS intake_day, coalesce(sum(storage), 0) / 7.0 AS storage_day
FROM weekly_fees GROUP BY week_start, organization
