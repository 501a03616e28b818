select collection, project, process_type_id, process_name, process_kind, template_name, reason
from (select p.collection, p.project, p.server_url, p.seq, p.process_type_id, pr.name as process_name,
       case when pr.name is null then null when pr.name in ('Basic', 'Agile', 'Scrum', 'CMMI') then 'System'
            else 'Inherited/Custom' end as process_kind,
       case when pr.name in ('Basic', 'Agile', 'Scrum', 'CMMI') then pr.name || '-custom-template'
            else pr.name end as template_name,
       case when p.process_type_id is null then 'no process property'
            when pr.name is null then 'process not found' end as reason
from (select * from projects where side = 'source'
      qualify row_number() over (partition by collection, project order by seq) = 1) p
left join (select * from processes where side = 'source'
           qualify row_number() over (partition by collection, type_id order by seq) = 1) pr
  on pr.collection = p.collection and pr.type_id = p.process_type_id)
