with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1), t as (select distinct fields['Custom.ReflectedWorkItemId'] as rid from work_items where side = 'target' and fields['Custom.ReflectedWorkItemId'] is not null)
select collection, id, cur.server_url || '/' || cur.project || '/_workitems/edit/' || cast(cur.id as varchar) as reflected_id from cur
where not exists (select 1 from t where t.rid = cur.server_url || '/' || cur.project || '/_workitems/edit/' || cast(cur.id as varchar))
