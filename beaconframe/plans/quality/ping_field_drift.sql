WITH stated AS (
    SELECT DISTINCT
        kind,
        day,
        client_id,
        unnest(['geo', 'locale', 'channel', 'os', 'partner_version']) AS field,
        unnest([
            ping ->> '$.meta.geoCountry',
            ping ->> '$.environment.settings.locale',
            channel,
            ping ->> '$.meta.os',
            partner_version
        ]) AS value
    FROM uploads
    WHERE kind IS NOT NULL AND client_id IS NOT NULL AND day IS NOT NULL
),
counts AS (
    SELECT
        stated.kind,
        field,
        days.day,
        value,
        count(*) FILTER (stated.day = days.day) AS today,
        count(*) - today AS earlier
    FROM (SELECT DISTINCT kind, day FROM stated) AS days
    JOIN stated ON stated.kind = days.kind AND stated.day BETWEEN days.day - 7 AND days.day
    GROUP BY 1, 2, 3, 4
),
changes AS (
    SELECT *, today / sum(today) OVER mix - earlier / sum(earlier) OVER mix AS change
    FROM counts
    WINDOW mix AS (PARTITION BY kind, field, day)
)
SELECT
    kind,
    field,
    strftime(day, '%Y%m%d') AS date,
    sum(today)::BIGINT AS client_values,
    sum(abs(change)) / 2 AS distance,
    first(value ORDER BY abs(change) DESC, value NULLS LAST) AS top_value,
    first(change ORDER BY abs(change) DESC, value NULLS LAST) AS top_change
FROM changes
GROUP BY kind, field, day
HAVING sum(earlier) > 0
