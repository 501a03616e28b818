select collection, project, changeset_id, author, created, coalesce(comment, 'No comment') as comment
from changesets where kind = 'changeset'
qualify row_number() over (partition by collection, project, changeset_id order by seq) = 1
