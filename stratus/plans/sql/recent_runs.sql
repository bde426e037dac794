with runs as (
    select dag_run_id, count(*) as rows, min(ingested_at) as first_ingested_at
    from forecast_raw where dag_run_id is not null group by dag_run_id
), cur as (
    select dag_run_id as current_run_id from runs
    order by first_ingested_at desc nulls last, dag_run_id limit 1
)
select cast(row_number() over (order by first_ingested_at desc nulls last, dag_run_id) as bigint) as position,
    dag_run_id, first_ingested_at, rows
from runs where dag_run_id <> (select current_run_id from cur)
order by first_ingested_at desc nulls last, dag_run_id limit 7
