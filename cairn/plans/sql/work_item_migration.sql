with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1), t as (select distinct fields['Custom.ReflectedWorkItemId'] as rid from work_items where side = 'target' and fields['Custom.ReflectedWorkItemId'] is not null),
todo as (select *, cur.server_url || '/' || cur.project || '/_workitems/edit/' || cast(cur.id as varchar) as rid from cur where not exists (select 1 from t where t.rid = cur.server_url || '/' || cur.project || '/_workitems/edit/' || cast(cur.id as varchar)))
select collection, id, field, left(regexp_replace(value, '[^ -~\n\r\t]+', '', 'g'), 1000000) as value
from (select collection, id, unnest(map_keys(fields)) as field, unnest(map_values(fields)) as value from todo)
where field <> 'Custom.ReflectedWorkItemId'
union all
select collection, id, 'Custom.ReflectedWorkItemId', rid from todo
