with m as (select max(ingested_at) as max_ingested_at from forecast_raw)
select max_ingested_at,
    cast(floor(epoch_us(timestamp '2026-12-02 06:00:00' - max_ingested_at) / 1000000) as bigint) as age_seconds,
    case when max_ingested_at is null then 'error'
         when timestamp '2026-12-02 06:00:00' - max_ingested_at > interval 50 hour then 'error'
         when timestamp '2026-12-02 06:00:00' - max_ingested_at > interval 26 hour then 'warn'
         else 'pass' end as status
from m
