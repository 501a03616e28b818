select collection, changeset_id, path, regexp_matches(hex(content[1:1024]), '^(..)*?(0[0-6]|0B|0E|0F|1[0-9A]|1[C-F]|7F)') as is_binary
from changes where content is not null
qualify row_number() over (partition by collection, changeset_id, path order by seq) = 1
