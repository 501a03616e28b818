select kind, scope, path, cast(length(path) as bigint) as path_length from (
  select distinct 'tfvc' as kind, collection as scope, path from tfvc_items where side = 'source'
  union all
  select distinct 'git', repo_id, path from git_items)
where length(path) > 259
