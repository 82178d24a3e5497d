SELECT aan, pid, rel_name, lookup_pid, if(lookup_pid = pid, 'DIRECT', 'VIA_PARENT') AS method FROM resolved_links
