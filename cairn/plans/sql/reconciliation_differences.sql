with m as (select nullif(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as u, nullif(regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as project, nullif(regexp_replace(recon_type, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as recon_type,
                  lower(nullif(regexp_replace(node_point, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '')) as side, nullif(regexp_replace(tag, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tag,
                  [nullif(regexp_replace(sheet_1, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(sheet_2, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(sheet_3, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), nullif(regexp_replace(sheet_4, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '')] as sheets
           from manifest_rows where sheet = 'load_plan'),
lp as (select *, regexp_replace(u, '/$', '') as server, regexp_extract(regexp_replace(u, '/+$', ''), '[^/]*$') as collection from m
       where u is not null and project is not null and recon_type is not null and side is not null and tag is not null),
e as (select distinct * from (select recon_type, tag, project, side, server, collection, unnest(sheets) as entity from lp) where entity is not null),
b as (select * from e where (recon_type, tag, project, entity) in (select (recon_type, tag, project, entity) from e where side = 'source')
                        and (recon_type, tag, project, entity) in (select (recon_type, tag, project, entity) from e where side = 'target')),
r as (select *, regexp_replace(server_url, '/$', '') as server from repos qualify row_number() over (partition by side, repo_id order by seq) = 1),
g as (select r.side, r.project, r.server, r.repo || ' ' || g.ref as record, g.ref, g.object_id, g.seq from git_refs g join r using (side, repo_id)),
w as (select *, regexp_replace(server_url, '/$', '') as server, server_url || '/' || project || '/_workitems/edit/' || id as own from work_items
      qualify row_number() over (partition by side, regexp_replace(server_url, '/$', ''), project, id order by rev desc, seq) = 1),
x as (
  select b.*, r.repo as record, null as value, r.seq from b join r using (side, project, server) where entity = 'repos'
  union all select b.*, g.record, g.object_id, g.seq from b join g using (side, project, server)
    where entity = 'branches' and recon_type = 'git' and starts_with(ref, 'refs/heads/') or entity = 'tags' and starts_with(ref, 'refs/tags/')
  union all select b.*, case when side = 'source' then own else coalesce(fields['Custom.ReflectedWorkItemId'], own) end, null, w.seq
    from b join w using (side, project, server) where entity = 'work_items'
  union all select b.*, t.path, case when entity = 'files' then cast(t.size as varchar) end, t.seq from b join tfvc_items t using (side, project, collection)
    where entity = 'branches' and recon_type = 'tfvc' and is_branch or entity = 'files' and is_folder is not true and valid_to is null),
f as (select * from x qualify row_number() over (partition by recon_type, tag, project, entity, side, record order by seq) = 1),
s as (select * from f where side = 'source'),
t as (select * from f where side = 'target')
select recon_type, tag, project, entity, record,
       case when t.side is null then 'missing' when s.side is null then 'extra' else 'different' end as problem,
       s.value as source_value, t.value as target_value
from s full join t using (recon_type, tag, project, entity, record)
where s.side is null or t.side is null or s.value is distinct from t.value
