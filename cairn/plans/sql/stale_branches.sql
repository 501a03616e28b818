with h as (select repo_id, branch, commit_id, author.date as d from git_commits
           qualify row_number() over (partition by repo_id, branch order by seq) = 1),
l as (select *, max(d) over (partition by repo_id) as repo_latest from h)
select repo_id, branch, commit_id as head_commit_id, d as head_date, repo_latest,
       cast(floor((epoch(repo_latest) - epoch(d)) / 86400) as bigint) as age_days,
       floor((epoch(repo_latest) - epoch(d)) / 86400) > 365 as stale
from l
