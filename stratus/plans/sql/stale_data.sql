with m as (select max(ingested_at) as newest from forecast_raw)
select newest is null or newest < timestamp '2026-12-02 06:00:00' - interval 26 hour as stale, newest from m
