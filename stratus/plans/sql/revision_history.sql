select city_id, to_timestamp(dt) as dt_utc,
    row_number() over (partition by city_id, dt order by ingested_at asc nulls first, source_file_name asc nulls first) as revision,
    count(*) over (partition by city_id, dt) as revisions,
    ingested_at, source_file_name, main_temp, main_humidity, trim(weather_main) as weather_main
from forecast_raw where city_id is not null
