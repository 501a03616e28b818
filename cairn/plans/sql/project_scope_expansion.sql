with t as (select row_id, regexp_replace(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '/$', '') as s, regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') as p from manifest_rows
           where sheet = 'project_scope' and nullif(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') is not null),
cand as (select s as server_url, p as project, row_id, -1 as sq from t where coalesce(p, '') <> ''
         union all
         select t.s, pr.project, t.row_id, pr.seq from t join projects pr
           on regexp_replace(pr.server_url, '/$', '') = t.s and pr.side = 'source' where coalesce(t.p, '') = '')
select server_url, project from cand
qualify row_number() over (partition by server_url, lower(project) order by row_id, sq) = 1
