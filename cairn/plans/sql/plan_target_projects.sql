with pairs as (select row_id, regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') as server_url, regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') as project,
                      regexp_replace(target_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') as target_url,
                      coalesce(nullif(regexp_replace(target_project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) as target_project
               from manifest_rows
               where sheet = 'work_item_pairs' and nullif(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') is not null and nullif(regexp_replace(target_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') is not null),
res as (select p.collection, p.project, p.server_url, p.seq, p.process_type_id, pr.name as process_name,
       case when pr.name is null then null when pr.name in ('Basic', 'Agile', 'Scrum', 'CMMI') then 'System'
            else 'Inherited/Custom' end as process_kind,
       case when pr.name in ('Basic', 'Agile', 'Scrum', 'CMMI') then pr.name || '-custom-template'
            else pr.name end as template_name,
       case when p.process_type_id is null then 'no process property'
            when pr.name is null then 'process not found' end as reason
from (select * from projects where side = 'source'
      qualify row_number() over (partition by collection, project order by seq) = 1) p
left join (select * from processes where side = 'source'
           qualify row_number() over (partition by collection, type_id order by seq) = 1) pr
  on pr.collection = p.collection and pr.type_id = p.process_type_id),
src as (select pairs.*, res.project as found, res.template_name, res.reason from pairs
        left join res on regexp_replace(res.server_url, '/$', '') = regexp_replace(pairs.server_url, '/$', '') and lower(res.project) = lower(pairs.project)
        qualify row_number() over (partition by pairs.row_id order by res.seq nulls last) = 1),
tgt as (select distinct regexp_replace(server_url, '/$', '') as u, project from projects where side = 'target'),
tpr as (select regexp_replace(server_url, '/$', '') as u, name, type_id from processes where side = 'target'
        qualify row_number() over (partition by regexp_replace(server_url, '/$', ''), name order by seq) = 1),
j as (select src.*, exists (select 1 from tgt where tgt.u = regexp_replace(src.target_url, '/$', '') and tgt.project = src.target_project) as ex,
             tpr.type_id as tid
      from src left join tpr on tpr.u = regexp_replace(src.target_url, '/$', '') and tpr.name = src.template_name),
a as (select *, case when ex then 'exists' when tid is not null then 'create' else 'skip' end as action from j)
select row_id, target_url, target_project, template_name, action,
       case when action = 'create' then tid end as template_id
from a
