with ranked as (
    select *, rank() over (partition by city_id, dt order by ingested_at desc nulls last) as rk
    from forecast_raw
), tops as (
    select *,
        count(*) over (partition by city_id, dt) as tie_count,
        row_number() over (partition by city_id, dt order by source_file_name desc nulls last) as rn
    from ranked where rk = 1
), staged as (
    select
        to_timestamp(dt) as dt_utc,
        visibility,
        cast(cast(pop as varchar) as decimal(18,2)) as pop,
        try_strptime(dt_txt, '%Y-%m-%d %H:%M:%S') as local_dt,
        cast(cast(main_temp as varchar) as decimal(18,2)) as main_temp,
        cast(cast(main_feels_like as varchar) as decimal(18,2)) as main_feels_like,
        cast(cast(main_temp_min as varchar) as decimal(18,2)) as main_temp_min,
        cast(cast(main_temp_max as varchar) as decimal(18,2)) as main_temp_max,
        main_pressure, main_sea_level, main_grnd_level, main_humidity,
        cast(cast(main_temp_kf as varchar) as decimal(18,2)) as main_temp_kf,
        clouds_all,
        cast(cast(wind_speed as varchar) as decimal(18,2)) as wind_speed,
        wind_deg,
        cast(cast(wind_gust as varchar) as decimal(18,2)) as wind_gust,
        trim(sys_pod) as sys_pod,
        cast(cast(rain_3h as varchar) as decimal(18,2)) as rain_3h,
        cast(cast(snow_3h as varchar) as decimal(18,2)) as snow_3h,
        city_id, trim(city_name) as city_name, trim(city_country) as city_country,
        city_population, city_timezone,
        to_timestamp(city_sunrise) as city_sunrise, to_timestamp(city_sunset) as city_sunset,
        cast(cast(city_coord_lat as varchar) as decimal(9,6)) as city_coord_lat,
        cast(cast(city_coord_lon as varchar) as decimal(9,6)) as city_coord_lon,
        weather_id, trim(weather_main) as weather_main,
        trim(weather_description) as weather_description, trim(weather_icon) as weather_icon,
        ingested_at, tie_count, source_file_name
    from tops where rn = 1
)
select local_dt, city_country, city_name, city_id, main_temp, main_temp_min, main_temp_max,
    main_feels_like, main_humidity, clouds_all, rain_3h, snow_3h, wind_speed,
    weather_main, weather_description, weather_id, ingested_at
from staged
