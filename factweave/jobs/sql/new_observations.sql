WITH {{stored}}, {{offered_facts}}
FROM offered o ANTI JOIN facts f ON f.name = o.entity_name AND f.content = o.content
