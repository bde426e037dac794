with revisions as (
    select city_id, to_timestamp(dt) as dt_utc, ingested_at, source_file_name, {
        local_dt: try_strptime(dt_txt, '%Y-%m-%d %H:%M:%S'), city_country: trim(city_country), city_name: trim(city_name),
        main_temp: cast(cast(main_temp as varchar) as decimal(18,2)), main_temp_min: cast(cast(main_temp_min as varchar) as decimal(18,2)),
        main_temp_max: cast(cast(main_temp_max as varchar) as decimal(18,2)),
        main_feels_like: cast(cast(main_feels_like as varchar) as decimal(18,2)), main_humidity: main_humidity, clouds_all: clouds_all,
        rain_3h: cast(cast(rain_3h as varchar) as decimal(18,2)), snow_3h: cast(cast(snow_3h as varchar) as decimal(18,2)),
        wind_speed: cast(cast(wind_speed as varchar) as decimal(18,2)), wind_gust: cast(cast(wind_gust as varchar) as decimal(18,2)),
        weather_main: trim(weather_main), weather_description: trim(weather_description), weather_id: weather_id} as now
    from forecast_raw where city_id is not null and dt is not null
    qualify row_number() over (partition by city_id, dt, ingested_at, source_file_name) = 1
), compared as (
    select *, row_number() over slot as n, lag(now) over slot as before
    from revisions window slot as (partition by city_id, dt_utc order by ingested_at nulls first, source_file_name)
), changed as (
    select *, row_number() over (partition by city_id, dt_utc order by n) as change_no
    from compared where n = 1 or now is distinct from before
), feed as (
    select city_id, dt_utc, change_no, 'insert' as op, ingested_at as changed_at, now as v from changed
    union all
    select city_id, dt_utc, change_no, 'retract', ingested_at, before from changed where n > 1
)
select city_id, dt_utc, change_no, op, changed_at, unnest(v) from feed
