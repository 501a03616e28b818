with r as (select collection, project, changeset_id, author, created, coalesce(comment, 'No comment') as comment
from changesets where kind = 'changeset'
qualify row_number() over (partition by collection, project, changeset_id order by seq) = 1),
l as (select 'collection' as column_name, max(coalesce(length(collection), 0)) as longest from r
      union all select 'project', max(coalesce(length(project), 0)) from r
      union all select 'changeset_id', max(coalesce(length(cast(changeset_id as varchar)), 0)) from r
      union all select 'author', max(coalesce(length(author), 0)) from r
      union all select 'created', max(coalesce(length(strftime(timezone('UTC', created), '%Y-%m-%d %H:%M:%S')), 0)) from r
      union all select 'comment', max(coalesce(length(comment), 0)) from r)
select column_name, cast(coalesce(longest, 0) as bigint) as longest,
       cast(least(greatest(coalesce(longest, 0), length(column_name)) + 2, 30) as bigint) as width
from l
