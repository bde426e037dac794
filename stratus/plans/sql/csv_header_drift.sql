with h as (
    select file_id, list_transform(string_split(split_part(content, chr(10), 1), ','),
        lambda x: trim(trim(trim(x), '"'))) as header
    from landed_files
), raw_cols as (
    select unnest(['dt', 'visibility', 'pop', 'dt_txt', 'main_temp', 'main_feels_like', 'main_temp_min',
        'main_temp_max', 'main_pressure', 'main_sea_level', 'main_grnd_level', 'main_humidity', 'main_temp_kf',
        'main_dew_point', 'clouds_all', 'wind_speed', 'wind_deg', 'wind_gust', 'sys_pod', 'rain_3h', 'snow_3h',
        'city_id', 'city_name', 'city_country', 'city_population', 'city_timezone', 'city_sunrise',
        'city_sunset', 'city_coord_lat', 'city_coord_lon', 'weather_id', 'weather_main',
        'weather_description', 'weather_icon', 'source_file_name', 'source_file_ts', 'ingested_at',
        'dag_run_id']) as c
), names as (
    select file_id, unnest(header) as name from h
)
select file_id, name as "column",
    case when lower(name) in (select c from raw_cols) then 'case' else 'unexpected' end as status
from names where name not in (select c from raw_cols)
union all
select h.file_id, r.c, 'missing' from h, raw_cols r
where not list_contains(list_transform(h.header, lambda x: lower(x)), r.c)
