select repo_id, branch, commit_id, comment, author.name as author, author.date as "date"
from git_commits
qualify row_number() over (partition by repo_id, branch order by seq) = 1
