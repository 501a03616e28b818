with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
sp as (select * from projects where side = 'source' qualify row_number() over (partition by collection, project order by seq) = 1),
tp as (select * from projects where side = 'target' qualify row_number() over (partition by collection, project order by seq) = 1),
types as (select distinct c.project, c.fields['System.WorkItemType'] as type from cur c
          where exists (select 1 from sp where sp.collection = c.collection and sp.project = c.project)
            and c.fields['System.WorkItemType'] is not null),
scoped as (select tp.project as target_project, tp.collection as tc, tp.process_type_id, types.type
           from types join tp on tp.project = types.project),
pr as (select * from processes where side = 'target' qualify row_number() over (partition by collection, type_id order by seq) = 1),
defs as (select collection as tc, type_id as process_type_id, w.name as type,
                list_contains(w.fields, 'Custom.ReflectedWorkItemId') as has
         from (select collection, type_id, unnest(work_item_types) as w from pr))
select distinct target_project, type,
       case when has is null then 'type missing' else 'field missing' end as reason
from scoped left join defs using (tc, process_type_id, type)
where has is null or not has
