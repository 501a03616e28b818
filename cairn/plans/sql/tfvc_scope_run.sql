with m as (select regexp_replace(nullif(regexp_replace(server_url, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), ''), '/$', '') as s, nullif(regexp_replace(project, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as p from manifest_rows where sheet = 'project_scope'),
scope as (select distinct collection, project from projects join m on regexp_replace(server_url, '/$', '') = s and (p is null or lower(p) = lower(project))
          where side = 'source'),
i as (select distinct collection, project, path from tfvc_items where side = 'source'),
b as (select distinct collection, project, path as branch from tfvc_items where side = 'source' and is_branch),
placed as (select i.collection, i.project, i.path, branch from i left join b on b.collection = i.collection and b.project = i.project
           and starts_with(i.path, branch))
select collection, project, 'branches' as report,
       (select count(*) from b where b.collection = s.collection and b.project = s.project)
       + (select least(count(*), 1) from i where i.collection = s.collection and i.project = s.project) as report_rows from scope s
union all select collection, project, 'files', (select count(*) from placed i where i.collection = s.collection
                 and i.project = s.project and i.path <> '$/' || s.project) from scope s
union all select collection, project, 'changesets', (select count(distinct changeset_id) from changesets c where kind = 'changeset'
                 and c.collection = s.collection and c.project = s.project) from scope s
union all select collection, project, 'shelvesets', (select count(distinct shelveset_id) from changesets c where kind = 'shelveset'
                 and c.collection = s.collection) from scope s
