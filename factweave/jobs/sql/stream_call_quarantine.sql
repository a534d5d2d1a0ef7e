WITH {{calls}}
SELECT call_seq, called_at, status AS reason, body
FROM calls WHERE status NOT IN ('ok', 'handshake')
