with r as (select * from repos where side = 'source' qualify row_number() over (partition by repo_id order by seq) = 1),
c as (select * from git_commits qualify row_number() over (partition by repo_id, branch, commit_id order by seq) = 1)
select r.collection, r.project, r.repo, c.repo_id, c.branch, c.commit_id, c.comment as message,
       c.author.name as author, c.author.date as commit_date
from c join r using (repo_id)
