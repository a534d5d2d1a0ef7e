WITH {{stored}}, {{pages}}
FROM pages
