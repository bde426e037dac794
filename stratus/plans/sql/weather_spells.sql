with latest as (
    select city_id, to_timestamp(dt) as dt_utc,
        cast(cast(main_temp as varchar) as decimal(18,2)) as main_temp,
        cast(cast(wind_speed as varchar) as decimal(18,2)) as wind_speed,
        coalesce(cast(cast(rain_3h as varchar) as decimal(18,2)), 0) as rain,
        coalesce(cast(cast(snow_3h as varchar) as decimal(18,2)), 0) as snow
    from forecast_raw where city_id is not null and dt is not null
    qualify row_number() over (partition by city_id, dt order by ingested_at desc nulls last, source_file_name desc nulls last) = 1
), banded as (
    select *, 'temp_category' as band, case when main_temp < 32 then 'freezing' when main_temp < 55 then 'cold'
        when main_temp < 70 then 'mild' when main_temp < 85 then 'warm' else 'hot' end as category from latest
    union all
    select *, 'wind_category', case when wind_speed < 5 then 'calm' when wind_speed < 15 then 'light'
        when wind_speed < 25 then 'moderate' when wind_speed < 40 then 'strong' else 'storm' end from latest
    union all
    select *, 'precip_type', case when rain > 0 and snow > 0 then 'rain_and_snow' when rain > 0 then 'rain'
        when snow > 0 then 'snow' else 'none' end from latest
), placed as (
    -- Slots of one spell share the time at which it would have had its slot number 0.
    select *, dt_utc - 3 * row_number() over (partition by city_id, band, category order by dt_utc) * interval 1 hour as spell
    from banded
)
select city_id, band, category, min(dt_utc) as starts_at, max(dt_utc) + interval 3 hours as ends_at, count(*) as slots,
    min(main_temp) as min_temp, max(wind_speed) as max_wind, cast(sum(rain + snow) as decimal(18,2)) as precipitation
from placed group by city_id, band, category, spell
