with m as (select row_id, nullif(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as server_url, nullif(regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as project,
                  nullif(regexp_replace(repo, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as repo, nullif(regexp_replace(branch, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as branch
           from manifest_rows where sheet = 'git_scope'),
acc as (select * from m where server_url is not null),
r as (select * from repos where side = 'source' qualify row_number() over (partition by repo_id order by seq) = 1),
wanted as (select distinct r.repo_id, regexp_replace(r.server_url, '/$', '') as server_url, r.project, r.repo,
                  case when acc.project is not null and acc.repo is not null then acc.branch end as want
           from r join acc on regexp_replace(r.server_url, '/$', '') = regexp_replace(acc.server_url, '/$', '')
                and (acc.project is null or (r.project = acc.project and (acc.repo is null or r.repo = acc.repo)))),
br as (select distinct repo_id, substr(ref, 12) as branch from git_refs
       where side = 'source' and starts_with(ref, 'refs/heads/'))
select distinct w.server_url, w.project, w.repo_id, w.repo, br.branch
from (select repo_id, server_url, project, repo, coalesce(list(want) filter (where want is not null), []) as wants
      from wanted group by all) w
join br using (repo_id)
where len(w.wants) = 0 or list_contains(w.wants, br.branch)
