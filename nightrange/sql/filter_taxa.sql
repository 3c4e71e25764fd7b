SELECT id, external_key FROM bat_nights WHERE external_key IN ('BTXK000007310296', 'BTXK000007310111')
