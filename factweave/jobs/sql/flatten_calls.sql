WITH {{calls}}
FROM items WHERE tool <> 'open_nodes'
