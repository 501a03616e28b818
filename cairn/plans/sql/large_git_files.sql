with r as (select * from repos where side = 'source' qualify row_number() over (partition by repo_id order by seq) = 1),
f as (select * from git_items where git_object_type = 'blob'
      qualify row_number() over (partition by repo_id, branch, path order by seq) = 1)
select f.repo_id, r.repo, f.branch, f.path, f.size from f join r using (repo_id) where f.size > 104857600
