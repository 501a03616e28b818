select repo_id, side, server_url, collection, project, repo, default_branch, size, seq
from repos where repo_id is not null and repo_id <> ''
qualify row_number() over (partition by side, repo_id order by seq) = 1
