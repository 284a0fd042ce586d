-- The countries of the API and of the GDP table, matched in full.
WITH responses AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM landed_files
    WHERE source_system = 'countries_api' AND status_code = 200
), elements AS (
    SELECT file_id, fetched_at, source_system,
        unnest(body -> '$[*]') AS country,
        generate_subscripts(body -> '$[*]', 1)::INT AS position
    FROM responses
    WHERE json_type(body) = 'ARRAY'
), flat AS (
    SELECT file_id, position,
        coalesce(country ->> '$.name.common', 'Unknown') AS country_name,
        coalesce(country ->> '$.capital[0]', 'Unknown') AS capital,
        coalesce((country ->> 'population')::BIGINT, 0) AS population,
        coalesce((country ->> 'area')::DOUBLE, 0) AS area_km2,
        coalesce(country ->> 'region', 'Unknown') AS region,
        coalesce(country ->> 'subregion', 'Unknown') AS subregion,
        coalesce(json_keys(country, '$.currencies')[1], 'Unknown') AS currency,
        coalesce(country ->> '$.timezones[0]', 'Unknown') AS timezone,
        fetched_at, source_system
    FROM elements
), countries AS (
    SELECT * FROM flat
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY fetched_at, file_id, position) = 1
)
SELECT country_name,
    CASE WHEN gdp.country_name IS NULL THEN 'api_only' WHEN api.country_name IS NULL THEN 'gdp_only'
        ELSE 'both' END AS found_in,
    population, gdp_usd_billion, gdp_growth_pct
FROM countries api FULL JOIN country_gdp gdp USING (country_name)
