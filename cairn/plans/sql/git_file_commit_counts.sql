select repo_id, path, count(distinct commit_id) as commit_count
from (select repo_id, commit_id, unnest(paths) as path from git_commits)
group by repo_id, path
