with p as (
    select payload_id, payload, loaded_at,
        case when payload is null or not json_valid(payload) then null else json_type(payload::json) end as t
    from forecast_payloads
), e as (
    select payload_id, loaded_at, t,
        case when t = 'ARRAY' then json_extract(payload::json, '$[*]')
             when t is not null then [payload::json] end as els
    from p
), r as (
    select payload_id, loaded_at,
        case when t is null then 'not_json'
             when t = 'ARRAY' and len(els) = 0 then 'empty_batch'
             else list_filter(list_transform(els, lambda x:
                 case when json_type(x) <> 'OBJECT' then 'not_object'
                      when coalesce(json_type(json_extract(x, '$.list')), '') <> 'ARRAY'
                           or json_array_length(json_extract(x, '$.list')) = 0 then 'missing_list'
                      when coalesce(json_type(json_extract(x, '$.city')), '') <> 'OBJECT' then 'missing_city'
                 end), lambda v: v is not null)[1]
        end as reason
    from e
)
, slots as (
    select e.payload_id, unnest(json_extract(x.el, '$.list[*]')) as s
    from e join r using (payload_id), (select unnest(e.els) as el) x
    where r.reason is null
)
select payload_id,
    count(*) filter (where json_type(s) = 'OBJECT'
        and try_strptime(json_extract_string(s, '$.dt_txt'), '%Y-%m-%d %H:%M:%S') is null) as dropped,
    count(*) as slots
from slots group by payload_id
having count(*) filter (where json_type(s) = 'OBJECT'
        and try_strptime(json_extract_string(s, '$.dt_txt'), '%Y-%m-%d %H:%M:%S') is null) > 0
