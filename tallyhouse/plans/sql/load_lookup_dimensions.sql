SELECT table_name, member_id, member_name FROM now_member
