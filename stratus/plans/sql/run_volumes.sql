with runs as (
    select dag_run_id, count(*) as rows, min(ingested_at) as first_ingested_at
    from forecast_raw where dag_run_id is not null group by dag_run_id
), cur as (
    select dag_run_id as current_run_id from runs
    order by first_ingested_at desc nulls last, dag_run_id limit 1
)
select r.dag_run_id, r.rows, r.first_ingested_at, r.dag_run_id = c.current_run_id as is_current
from runs r cross join cur c
