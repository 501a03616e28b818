with cur as (select * from work_items qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
m as (select row_id, nullif(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as s, nullif(regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as p, nullif(regexp_replace(target_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tu,
             nullif(regexp_replace(target_project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tp
      from manifest_rows where sheet = 'work_item_pairs'),
pairs as (select row_id, regexp_replace(s, '/$', '') as s, p, regexp_replace(tu, '/$', '') as tu, coalesce(tp, p) as tp
          from m where s is not null and p is not null and tu is not null),
proj as (select regexp_replace(server_url, '/$', '') as tu, project as tp, collection, process_type_id from projects where side = 'target'
         qualify row_number() over (partition by regexp_replace(server_url, '/$', ''), project order by seq) = 1),
proc as (select collection, type_id, unnest(work_item_types) as t from (
           select * from processes where side = 'target' qualify row_number() over (partition by collection, type_id order by seq) = 1)),
defs as (select row_id, t.name as type, t.fields as defined from pairs join proj using (tu, tp)
         join proc on proc.collection = proj.collection and type_id = process_type_id),
held as (select row_id, collection, id, fields['System.WorkItemType'] as type, unnest(map_entries(fields)) as e
         from cur join pairs on regexp_replace(server_url, '/$', '') = s and project = p
         where side = 'source' and fields['System.WorkItemType'] is not null)
select row_id, type, e.key as field, case when defined is null then 'type missing' else 'field missing' end as reason, count(*) as items
from held left join defs using (row_id, type)
where e.value <> '' and (defined is null or not list_contains(defined, e.key))
group by all
