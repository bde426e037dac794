with cur as (
    select * from landed_files l
    where file_id = (select arg_max(file_id, (modified_at, file_id)) from landed_files x where x.path = l.path)
), landed as (
    select distinct file_name, true as landed from cur
), led as (
    select file_name, count(*) filter (where status = 'LOADED') as ledger_loads,
        coalesce(sum(rows_loaded) filter (where status = 'LOADED'), 0) as ledger_rows
    from load_history group by file_name
), r as (
    select source_file_name as file_name, count(*) as raw_rows
    from forecast_raw where source_file_name is not null group by 1
), names as (
    select file_name from landed union select file_name from led union select file_name from r
), j as (
    select n.file_name, coalesce(l.landed, false) as landed, coalesce(d.ledger_loads, 0) as ledger_loads,
        coalesce(d.ledger_rows, 0) as ledger_rows, coalesce(r.raw_rows, 0) as raw_rows
    from names n left join landed l using (file_name) left join led d using (file_name) left join r using (file_name)
)
select file_name, landed, ledger_loads, ledger_rows, raw_rows,
    case when landed and ledger_loads = 0 then 'never_loaded'
         when not landed then 'not_landed'
         when ledger_rows <> raw_rows then 'mismatch'
         else 'ok' end as state
from j
