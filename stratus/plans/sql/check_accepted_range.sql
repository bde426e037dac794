with ranked as (
    select *, row_number() over (partition by city_id, dt order by ingested_at desc nulls last, source_file_name desc nulls last) as rn
    from forecast_raw
), s as (select city_id, to_timestamp(dt) as dt_utc, main_humidity, clouds_all, cast(cast(pop as varchar) as decimal(18,2)) as pop, wind_deg from ranked where rn = 1)
select city_id, dt_utc, 'main_humidity' as "column", cast(main_humidity as double) as value from s where main_humidity < 0 or main_humidity > 100
union all select city_id, dt_utc, 'clouds_all', cast(clouds_all as double) from s where clouds_all < 0 or clouds_all > 100
union all select city_id, dt_utc, 'pop', cast(pop as double) from s where pop < 0 or pop > 1
union all select city_id, dt_utc, 'wind_deg', cast(wind_deg as double) from s where wind_deg < 0 or wind_deg > 360
