with cur as (select * from work_items qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
src as (select server_url || '/' || project || '/_workitems/edit/' || id as rid, collection, id, project,
               unnest(map_keys(fields)) as field, unnest(map_values(fields)) as value from cur where side = 'source'),
found as (select t.collection as target_collection, t.id as target_id, s.field, s.collection as source_collection, s.id as source_id,
                case when s.field in ('System.TeamProject', 'System.AreaPath', 'System.IterationPath') and s.value = s.project then t.project
            when s.field in ('System.AreaPath', 'System.IterationPath') and starts_with(s.value, s.project || '\') then t.project || substr(s.value, length(s.project) + 1)
            else s.value end as expected_value,
                t.fields[s.field] as actual_value
         from src s join cur t on t.side = 'target' and t.fields['Custom.ReflectedWorkItemId'] = s.rid
         where s.value is not null and s.field not in ('System.Id', 'System.ChangedDate'))
select target_collection, target_id, field, source_collection, source_id,
       case when actual_value is null then 'missing' else 'different' end as problem, expected_value, actual_value
from found where actual_value is distinct from expected_value
