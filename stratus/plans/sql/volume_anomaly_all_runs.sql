with runs as (
    select dag_run_id, count(*) as rows, min(ingested_at) as first_ingested_at
    from forecast_raw where dag_run_id is not null group by dag_run_id
), cur as (
    select dag_run_id as current_run_id from runs
    order by first_ingested_at desc nulls last, dag_run_id limit 1
), scored as (
    select *, count(*) over w as runs_available, avg(rows) over w as a
    from runs
    window w as (order by first_ingested_at asc nulls last, dag_run_id rows between 7 preceding and 1 preceding)
)
select dag_run_id, first_ingested_at, rows, runs_available, runs_available >= 3 as checked,
    case when runs_available >= 3 then rows < a / 2 end as anomalous,
    case when runs_available >= 3 then a end as rolling_avg,
    case when runs_available >= 3 then a / 2 end as threshold
from scored
