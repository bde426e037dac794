with ranked as (
    select *, rank() over (partition by city_id, dt order by ingested_at desc nulls last) as rk
    from forecast_raw
), tied as (select * from ranked where rk = 1)
select city_id, to_timestamp(dt) as dt_utc, any_value(ingested_at) as ingested_at, count(*) as tie_count,
    count(distinct source_file_name) as files, max(source_file_name) as winning_file
from tied group by city_id, dt having count(*) > 1
