with r as (select * from repos where side = 'source' qualify row_number() over (partition by repo_id order by seq) = 1),
h as (select * from git_commits qualify row_number() over (partition by repo_id, branch order by seq) = 1),
it as (select * from git_items qualify row_number() over (partition by repo_id, branch, path order by seq) = 1),
cc as (select repo_id, path, count(distinct commit_id) as commit_count
       from (select repo_id, commit_id, unnest(paths) as path from git_commits) group by all)
select it.repo_id, r.repo, it.branch, it.path, regexp_extract(it.path, '[^/]*$') as file_name,
       case when it.is_folder or (it.is_folder is null and it.git_object_type = 'tree') then 'Folder' else 'File' end as file_type,
       cast(length(it.path) - length(replace(it.path, '/', '')) - 1 as bigint) as folder_level,
       coalesce(it.size, 0) as size, coalesce(cc.commit_count, 0) as commit_count,
       h.commit_id as head_commit_id, h.comment as head_comment, h.author.name as head_author,
       h.author.date as head_date
from it join r using (repo_id) join h using (repo_id, branch) left join cc using (repo_id, path)
