with m as (select nullif(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as u, nullif(regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as project, nullif(regexp_replace(recon_type, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as recon_type,
                  lower(nullif(regexp_replace(node_point, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '')) as side, nullif(regexp_replace(tag, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tag,
                  [nullif(regexp_replace(sheet_1, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(sheet_2, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(sheet_3, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(sheet_4, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '')] as sheets
           from manifest_rows where sheet = 'load_plan'),
lp as (select *, regexp_replace(u, '/$', '') as server, regexp_extract(regexp_replace(u, '/+$', ''), '[^/]*$') as collection from m
       where u is not null and project is not null and recon_type is not null and side is not null and tag is not null),
names as (select recon_type, tag, project, min(collection) filter (side = 'source') as source_collection,
                 min(collection) filter (side = 'target') as target_organization from lp group by all),
e as (select distinct * from (select recon_type, tag, project, side, server, collection, unnest(sheets) as entity from lp) where entity is not null),
r as (select distinct side, repo_id, project, regexp_replace(server_url, '/$', '') as server from repos),
refs as (select distinct r.side, r.project, r.server, g.repo_id, g.ref from git_refs g join r using (side, repo_id)),
n as (select recon_type, tag, project, side, entity, case
   when entity = 'repos' then (select count(*) from r where r.side = e.side and r.project = e.project and r.server = e.server)
   when entity = 'branches' and recon_type = 'git' then (select count(*) from refs r where r.side = e.side and r.project = e.project
        and r.server = e.server and starts_with(ref, 'refs/heads/'))
   when entity = 'tags' then (select count(*) from refs r where r.side = e.side and r.project = e.project
        and r.server = e.server and starts_with(ref, 'refs/tags/'))
   when entity = 'work_items' then (select count(distinct id) from work_items w where w.side = e.side and w.project = e.project
        and regexp_replace(w.server_url, '/$', '') = e.server)
   when entity = 'branches' and recon_type = 'tfvc' then (select count(distinct path) from tfvc_items t where is_branch and t.side = e.side
        and t.project = e.project and t.collection = e.collection)
   when entity = 'files' then (select count(distinct path) from tfvc_items t where is_folder is not true and valid_to is null
        and t.side = e.side and t.project = e.project and t.collection = e.collection)
   else 0 end as n from e),
c as (select recon_type, tag, project, entity, cast(sum(n) filter (side = 'source') as bigint) as source_count,
             cast(sum(n) filter (side = 'target') as bigint) as target_count from n group by all)
select recon_type, tag, project, entity, source_collection, source_count, target_organization, target_count,
       case when bool_and(coalesce(source_count = target_count, false)) over (partition by recon_type, tag, project)
            then 'MATCHED' else 'NOT MATCHED' end as status, '' as remarks, '' as verification
from c join names using (recon_type, tag, project)
