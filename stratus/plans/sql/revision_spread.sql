with ranked as (
    select *,
        first_value(cast(cast(main_temp as varchar) as decimal(18,2))) over (
            partition by city_id, dt order by ingested_at desc nulls last, source_file_name desc nulls last) as final_temp
    from forecast_raw where city_id is not null
), r as (
    select city_id, cast(floor((dt - epoch(ingested_at)) / 86400) as bigint) as lead_days,
        abs(main_temp - cast(final_temp as double)) as d
    from ranked
    where ingested_at is not null and main_temp is not null and final_temp is not null
)
select city_id, lead_days, count(*) as revisions, avg(d) as mean_abs_diff, max(d) as max_abs_diff
from r where lead_days >= 0 group by city_id, lead_days
