select distinct * from (
  select r.collection, r.project, r.repo as repository, substr(g.ref, 12) as branch
  from repos r join git_refs g on g.repo_id = r.repo_id
  where r.side = 'source' and g.side = 'source' and starts_with(g.ref, 'refs/heads/')
  union all
  select collection, project, 'TFVC', '$/' || project || ' [root]' from projects
  where side = 'source' and tfvc_listed
  union all
  select collection, project, 'TFVC', coalesce(nullif(branch_name, ''), nullif(path, ''), 'Unnamed Branch')
  from tfvc_items where side = 'source' and is_branch)
