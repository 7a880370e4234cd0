{labels}
SELECT client_id, report_next_end FROM spine
