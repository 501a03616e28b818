with m as (select row_id, nullif(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as s, nullif(regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as p, nullif(regexp_replace(repo, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as r,
           nullif(regexp_replace(target_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as ts, nullif(regexp_replace(target_project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tp, nullif(regexp_replace(target_repo, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as tr
           from manifest_rows where sheet = 'repo_pairs'),
pairs as (select row_id,
            (select arg_min(repo_id, seq) from repos where side = 'source' and regexp_replace(server_url, '/$', '') = regexp_replace(s, '/$', '') and project = p and repo = r) as sid,
            (select arg_min(repo_id, seq) from repos where side = 'target' and regexp_replace(server_url, '/$', '') = regexp_replace(ts, '/$', '') and project = tp and repo = tr) as tid
          from m),
refs as (select side, repo_id, ref, arg_min(object_id, seq) as oid from git_refs group by all),
a as (select row_id, ref, oid from pairs join refs on side = 'source' and repo_id = sid where tid is not null),
b as (select row_id, ref, oid from pairs join refs on side = 'target' and repo_id = tid where sid is not null)
select row_id, ref, sid as source_repo_id, tid as target_repo_id, a.oid as source_object_id, b.oid as target_object_id,
       case when b.oid is null then 'create' when a.oid is null then 'delete' when a.oid <> b.oid then 'update' else 'unchanged' end as action
from a full join b using (row_id, ref) join pairs using (row_id)
