with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
tm as (select fields['Custom.ReflectedWorkItemId'] as rid, min(id) as tid from work_items
       where side = 'target' and fields['Custom.ReflectedWorkItemId'] is not null group by 1),
ids as (select cur.collection, cur.id, cur.project, tm.tid from cur left join tm on tm.rid = cur.server_url || '/' || cur.project || '/_workitems/edit/' || cast(cur.id as varchar)),
e as (select distinct collection, id as source_id, r.rel as rel,
             try_cast(string_split(r.url, '/workItems/')[-1] as bigint) as other_id
      from (select collection, id, unnest(relations) as r from cur) where starts_with(r.rel, 'System.LinkTypes.'))
select distinct e.collection, e.source_id, e.rel, e.other_id, s.tid as target_source_id, o.tid as target_other_id,
       case when o.id is null or s.tid is null or o.tid is null then 'dangling'
            when s.project <> o.project then 'cross_project' else 'mapped' end as status
from e left join ids s on s.collection = e.collection and s.id = e.source_id
left join ids o on o.collection = e.collection and o.id = e.other_id
