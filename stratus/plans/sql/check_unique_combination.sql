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
), delta as (
    select local_dt, city_country, city_name, city_id, main_temp, main_temp_min, main_temp_max,
        main_feels_like, main_humidity, clouds_all, rain_3h, snow_3h, wind_speed,
        weather_main, weather_description, weather_id, ingested_at, wind_gust
    from staged
    where ingested_at >= (select max(ingested_at) from published_forecast) - interval 0 day
), fact as (
    select p.*, cast(null as decimal(18,2)) as wind_gust from published_forecast p
    where not exists (select 1 from delta d where d.city_id = p.city_id and d.local_dt = p.local_dt)
    union all
    select * from delta
), daily as (
    select cast(local_dt as date) as forecast_date, city_id, city_name, city_country,
        min(main_temp_min) as temp_min, max(main_temp_max) as temp_max,
        sign(cast(sum(main_temp * 100) as hugeint)) * ((2 * abs(cast(sum(main_temp * 100) as hugeint)) + count(main_temp)) // (2 * count(main_temp))) / 100 as temp_avg,
        sign(cast(sum(main_feels_like * 100) as hugeint)) * ((2 * abs(cast(sum(main_feels_like * 100) as hugeint)) + count(main_feels_like)) // (2 * count(main_feels_like))) / 100 as feels_like_avg,
        sign(cast(sum(main_humidity * 100) as hugeint)) * ((2 * abs(cast(sum(main_humidity * 100) as hugeint)) + count(main_humidity)) // (2 * count(main_humidity))) / 100 as humidity_avg,
        sign(cast(sum(wind_speed * 100) as hugeint)) * ((2 * abs(cast(sum(wind_speed * 100) as hugeint)) + count(wind_speed)) // (2 * count(wind_speed))) / 100 as wind_speed_avg,
        sign(cast(sum(clouds_all * 100) as hugeint)) * ((2 * abs(cast(sum(clouds_all * 100) as hugeint)) + count(clouds_all)) // (2 * count(clouds_all))) / 100 as clouds_avg,
        round(sum(coalesce(rain_3h, 0)), 2) as total_rain,
        round(sum(coalesce(snow_3h, 0)), 2) as total_snow,
        count(*) as forecast_periods
    from fact
    group by all
)
select 'staged_forecast' as model, city_id, strftime(dt_utc at time zone 'UTC', '%Y-%m-%d %H:%M:%S') as "at", count(*) as occurrences
from staged group by city_id, dt_utc having count(*) > 1
union all
select 'forecast_fact_incremental', city_id, strftime(local_dt, '%Y-%m-%d %H:%M:%S'), count(*)
from fact group by city_id, local_dt having count(*) > 1
union all
select 'daily_fact', city_id, strftime(forecast_date, '%Y-%m-%d'), count(*)
from daily group by city_id, forecast_date having count(*) > 1
