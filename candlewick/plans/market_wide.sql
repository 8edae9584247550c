SELECT ts,
       map_from_entries(list(struct_pack(k := symbol, v := open))) AS open,
       map_from_entries(list(struct_pack(k := symbol, v := high))) AS high,
       map_from_entries(list(struct_pack(k := symbol, v := low))) AS low,
       map_from_entries(list(struct_pack(k := symbol, v := close))) AS close,
       map_from_entries(list(struct_pack(k := symbol, v := volume))) AS volume
FROM hourly_bars
GROUP BY ts
