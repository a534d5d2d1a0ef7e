WITH {{stored}}, {{offered_facts}}, {{added_facts}}
{{added_report}}
