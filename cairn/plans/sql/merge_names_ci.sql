select side, collection, project from projects
qualify row_number() over (partition by side, collection, lower(project) order by seq) = 1
