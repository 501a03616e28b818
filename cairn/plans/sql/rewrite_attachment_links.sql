with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
d as (select collection, id, fields['System.Description'] as old,
             replace(fields['System.Description'], server_url || '/_apis/wit/attachments/',
                     'https://cloud.devhub.example/halvard-cloud/_apis/wit/attachments/') as description from cur)
select collection, id, description from d where description <> old
