with marked as (
    select city_id, dt, ingested_at, source_file_name,
        coalesce(ingested_at >= timestamp '2026-10-26' and ingested_at < timestamp '2026-11-02', false) as faulty
    from forecast_raw
), ranked as (
    select *, row_number() over (partition by city_id, dt order by ingested_at desc nulls last, source_file_name desc nulls last) as n,
        row_number() over (partition by city_id, dt, faulty order by ingested_at desc nulls last, source_file_name desc nulls last) as among_alike,
        count(*) filter (faulty) over (partition by city_id, dt) as withdrawn_rows
    from marked
), lost as (select * from ranked where n = 1 and faulty),
rest as (select * from ranked where not faulty and among_alike = 1)
select l.city_id, to_timestamp(l.dt) as dt_utc, l.ingested_at as withdrawn_at, l.source_file_name as withdrawn_file, l.withdrawn_rows,
    case when r.n is null then 'removed' else 'restored' end as outcome, r.ingested_at as restored_at, r.source_file_name as restored_file
from lost l left join rest r on l.city_id is not distinct from r.city_id and l.dt is not distinct from r.dt
