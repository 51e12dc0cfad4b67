SELECT partition_id, record_offset, ${record_text} AS message FROM ${topic_readings}
