with runs as (
    select dag_run_id, count(*) as rows, min(ingested_at) as first_ingested_at
    from forecast_raw where dag_run_id is not null group by dag_run_id
), cur as (
    select dag_run_id as current_run_id from runs
    order by first_ingested_at desc nulls last, dag_run_id limit 1
), hist as (
    select rows from runs where dag_run_id <> (select current_run_id from cur)
    order by first_ingested_at desc nulls last, dag_run_id limit 7
), agg as (
    select (select current_run_id from cur) as dag_run_id,
        coalesce((select rows from runs where dag_run_id = (select current_run_id from cur)), 0) as current_count,
        (select count(*) from hist) as runs_available,
        (select avg(rows) from hist) as a
)
select dag_run_id, current_count, runs_available, runs_available >= 3 as checked,
    case when runs_available >= 3 then current_count < a / 2 end as anomalous,
    case when runs_available >= 3 then a end as rolling_avg,
    case when runs_available >= 3 then a / 2 end as threshold,
    case when runs_available < 3 then 'insufficient_history' end as reason
from agg
