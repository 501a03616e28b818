with p as (select distinct collection, project from projects where side = 'source'),
r as (select distinct collection, project, repo_id from repos where side = 'source'),
rr as (select distinct r.collection, r.project, g.repo_id, g.ref from git_refs g join r using (repo_id) where g.side = 'source'),
cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
att as (select collection, project, sum(size) as b from (
          select distinct collection, project, id, r.url, r.size from
          (select collection, project, id, unnest(relations) as r from cur) where r.rel = 'AttachedFile') group by all)
select p.collection, p.project,
  cast((select count(*) from r where r.collection = p.collection and r.project = p.project) as bigint) as repos,
  cast((select count(*) from rr where rr.collection = p.collection and rr.project = p.project
        and starts_with(rr.ref, 'refs/heads/')) as bigint) as branches,
  cast((select count(*) from rr where rr.collection = p.collection and rr.project = p.project
        and starts_with(rr.ref, 'refs/tags/')) as bigint) as tags,
  cast((select count(distinct id) from work_items w where w.side = 'source' and w.collection = p.collection
        and w.project = p.project) as bigint) as work_items,
  cast(coalesce((select b from att where att.collection = p.collection and att.project = p.project), 0) as bigint) as attachment_bytes,
  cast((select count(distinct changeset_id) from changesets c where c.kind = 'changeset'
        and c.collection = p.collection and c.project = p.project) as bigint) as changesets,
  cast((select count(distinct path) from changes c where c.collection = p.collection and c.project = p.project) as bigint) as tfvc_paths
from p
